SELECT date AS date_day FROM {{ dim_date }}
