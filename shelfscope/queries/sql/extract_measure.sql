WITH sized AS (
    SELECT listing_id, if(NOT {{ placeholder(product_weight) }}, product_weight, regexp_extract(title,
        '(?i)(\d+(\.\d+)?[ \t-\r]*(kg|kilograms?|g|gm|grams?|m|ml|milliliter|l|liters?|pcs?|piece))($|[^\pL\pN_])', 1
    )) AS size, lower(regexp_extract(coalesce(size, ''), '[A-Za-z]+')) AS letters, {{ numeral(size) }} AS quantity
    FROM raw_listings
)
SELECT listing_id,
    CASE WHEN letters IN ('kg', 'kilogram', 'kilograms') THEN 'Kilogram'
        WHEN letters IN ('g', 'gm', 'gram', 'grams') THEN 'Gram'
        WHEN letters IN ('m', 'ml', 'milliliter') THEN 'Milliliter'
        WHEN letters IN ('l', 'liter', 'liters') THEN 'Liter'
        WHEN letters IN ('pc', 'pcs', 'piece', '') THEN 'Piece'
        ELSE upper(letters[1]) || letters[2:] END AS product_measuring_unit,
    if(product_measuring_unit = 'Piece', 0, coalesce(quantity, 0)) AS product_weight,
    if(product_measuring_unit = 'Piece', coalesce(quantity, 1), 1) AS product_count
FROM sized
