SELECT listing_id, category_form,
    (SELECT arg_min(label, rule_id) FROM taxonomy_rules
     WHERE kind = 'category_alias' AND lower({{ trim(pattern) }}) = category_form) AS category
FROM {{ normalize_labels }}
