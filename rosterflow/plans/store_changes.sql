SELECT * FROM store_changes
