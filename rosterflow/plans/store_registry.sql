SELECT * FROM store_registry
