WITH pointed AS (
    SELECT listing_id,
        regexp_replace(regexp_replace(lower(title), '(\d),(\d)', '\1.\2', 'g'), '(\d),(\d)', '\1.\2', 'g') AS text
    FROM raw_listings
), found AS (
    SELECT listing_id,
        regexp_extract(text, '(\d+(?:\.\d+)?)\s*x\s*(\d+(?:\.\d+)?)\s*(ml|l|gm?|kg|oz|pcs|pieces?)(?:$|[^\pL\pN_])',
            ['items', 'size', 'unit']) AS multipack,
        regexp_extract(text, '()(\d+(?:\.\d+)?)\s*(ml|l|gm?|kg|oz|pcs|pieces?)(?:$|[^\pL\pN_])',
            ['items', 'size', 'unit']) AS single
    FROM pointed
), chosen AS (
    SELECT listing_id, CASE WHEN multipack.unit <> '' THEN multipack WHEN single.unit <> '' THEN single END AS pack
    FROM found
)
SELECT listing_id, if(pack.items = '', 1, TRY_CAST(pack.items AS DOUBLE)) AS pack_count, pack.size::DOUBLE AS unit_size,
    CASE WHEN pack.unit = 'gm' THEN 'g' WHEN pack.unit LIKE 'piece%' THEN 'pcs' ELSE pack.unit END AS unit,
    pack_count * unit_size AS total_size,
    if(unit = 'g' AND total_size >= 1000, total_size / 1000, total_size) AS display_size,
    if(unit = 'g' AND total_size >= 1000, 'kg', unit) AS display_unit
FROM chosen
