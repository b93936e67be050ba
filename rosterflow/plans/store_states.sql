SELECT * FROM store_states
