SELECT * FROM qa_unclassified
