SELECT * FROM qa_bridge_mismatch
