SELECT * FROM raw_category_translation
