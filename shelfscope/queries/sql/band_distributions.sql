WITH bands(measure, band_order, band, above, up_to) AS (
    VALUES ('price', 1, 'Under 50 EGP', NULL, 50), ('price', 2, '50-100 EGP', 50, 100),
        ('price', 3, '100-250 EGP', 100, 250), ('price', 4, '250-500 EGP', 250, 500),
        ('price', 5, '500-1000 EGP', 500, 1000), ('price', 6, 'Over 1000 EGP', 1000, NULL),
        ('discount', 1, 'No Discount', -0.001::DOUBLE, 0), ('discount', 2, '1-10%', 0, 10),
        ('discount', 3, '10-25%', 10, 25), ('discount', 4, '25-50%', 25, 50), ('discount', 5, '50%+', 50, NULL)
), measured AS (
    UNPIVOT (SELECT product_current_price AS price, product_discount_percentage AS discount FROM {{ wide_listings }})
    ON * INTO NAME of_measure VALUE amount
)
SELECT measure, band_order, band, count(amount) AS listings
FROM bands LEFT JOIN measured ON measure = of_measure AND (amount > above AND amount <= up_to) IS NOT FALSE
GROUP BY ALL
