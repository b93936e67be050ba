SELECT * FROM store_state_summary
