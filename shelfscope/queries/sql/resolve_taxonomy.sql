WITH forms AS (
    SELECT * FROM (UNPIVOT {{ normalize_labels }} ON category_form, subcategory_form, name_form
        INTO NAME field VALUE text)
    WHERE field = 'name_form' OR text NOT IN (SELECT brand FROM {{ brands_used_as_categories }})
), steps(step, kind, field) AS (
    VALUES (1, 'category_alias', 'category_form'), (2, 'category_rule', 'category_form'),
        (3, 'category_alias', 'subcategory_form'), (4, 'category_rule', 'subcategory_form'),
        (5, 'category_rule', 'name_form'),
        (1, 'subcategory_alias', 'subcategory_form'), (2, 'subcategory_rule', 'subcategory_form'),
        (3, 'subcategory_alias', 'category_form'), (4, 'subcategory_rule', 'category_form'),
        (5, 'subcategory_rule', 'name_form')
), hits AS (
    SELECT listing_id, kind, label, [step, rule_id] AS priority
    FROM forms JOIN steps USING (field) JOIN taxonomy_rules USING (kind)
    WHERE if(kind LIKE '%alias', lower({{ trim(pattern) }}) = text, TRY(regexp_matches(text, pattern)))
)
SELECT listing_id,
    arg_min(label, priority) FILTER (kind LIKE 'category%') AS product_category,
    arg_min(label, priority) FILTER (kind LIKE 'subcategory%') AS product_subcategory
FROM (SELECT listing_id FROM raw_listings) LEFT JOIN hits USING (listing_id)
GROUP BY listing_id
