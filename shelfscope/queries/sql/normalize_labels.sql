SELECT listing_id,
    {{ form(product_category) }} AS category_form,
    {{ form(product_subcategory) }} AS subcategory_form,
    {{ form(product_brand) }} AS brand_form,
    {{ form(title) }} AS name_form
FROM raw_listings
