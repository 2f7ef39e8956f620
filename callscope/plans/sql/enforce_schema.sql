SELECT * FROM typed_text
