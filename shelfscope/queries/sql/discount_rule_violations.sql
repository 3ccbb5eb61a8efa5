WITH judged AS (
    SELECT *, product_has_discount AS flag, product_discount_amount AS amount,
        product_discount_percentage AS percentage,
        product_old_price - product_current_price AS saving,
        flag = 1 AND abs(amount - saving) > 0.01::DOUBLE AS discount_amount,
        flag = 1 AND product_old_price > 0 AND abs(percentage - saving / product_old_price * 100) > 0.5
            AS discount_percentage,
        flag = 1 AND (amount <= 0 OR percentage <= 0) AS discount_positive,
        flag = 0 AND (amount <> 0 OR percentage <> 0) AS no_discount_zero
    FROM {{ fact_product }}
)
SELECT check_name, fact_id, product_sk, seller_sk,
    product_current_price, product_old_price, product_discount_amount, product_discount_percentage
FROM judged
UNPIVOT (broken FOR check_name IN (discount_amount, discount_percentage, discount_positive, no_discount_zero))
WHERE broken
