SELECT * FROM traced_lines
