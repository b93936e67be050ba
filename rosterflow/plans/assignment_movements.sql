SELECT * FROM assignment_movements
