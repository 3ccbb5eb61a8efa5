WITH products AS (
    SELECT feed, handle, title, body_html, [tag FOR tag IN tags IF tag IS NOT NULL] AS tags FROM storefront_products
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY feed, handle)
), hints AS (
    SELECT feed, handle, 'tag' AS source, 1 AS turn, generate_subscripts(tags, 1) AS place, unnest(tags) AS text
    FROM products
    UNION ALL
    SELECT feed, handle, 'collection', 2,
        row_number() OVER (PARTITION BY feed, handle ORDER BY is_marketing, size NULLS LAST, length(name), name), name
    FROM {{ collection_memberships }}
    UNION ALL
    SELECT feed, handle, 'text', 3, 1,
        array_to_string([{{ clean(part) }} FOR part IN list_concat([title], tags, [body_html])], ' ')
    FROM products
), hits AS (
    SELECT feed, handle, source, label
    FROM (SELECT *, {{ form(text) }} AS hint FROM hints) JOIN taxonomy_rules ON kind LIKE 'subcategory%'
    WHERE hint NOT IN (SELECT brand FROM {{ brands_used_as_categories }})
        AND if(kind LIKE '%alias', lower({{ trim(pattern) }}) = hint, TRY(regexp_matches(hint, pattern)))
    QUALIFY row_number() OVER (PARTITION BY feed, handle ORDER BY turn, place, kind, rule_id) = 1
), labelled AS (
    SELECT feed, handle, coalesce(label, category) AS subcategory,
        coalesce(source, if(category IS NULL, 'none', 'fallback')) AS source,
        replace(lower(array_to_string(list_prepend(subcategory, tags), ' ')), ' ', '-') AS words
    FROM products JOIN {{ primary_collection }} USING (feed, handle) LEFT JOIN hits USING (feed, handle)
)
SELECT feed, handle, subcategory, source, first(label ORDER BY length(pattern) DESC, rule_id) AS category
FROM labelled LEFT JOIN taxonomy_rules ON kind = 'category_keyword' AND contains(words, pattern)
GROUP BY ALL
