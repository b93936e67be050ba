SELECT * FROM qa_repeated_points
