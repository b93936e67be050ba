SELECT * FROM person_movements
