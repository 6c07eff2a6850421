SELECT * FROM current_lines
