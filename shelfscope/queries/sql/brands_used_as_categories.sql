SELECT DISTINCT brand FROM (SELECT {{ form(pattern) }} AS brand FROM taxonomy_rules WHERE kind = 'brand_noise')
WHERE brand IS NOT NULL
