SELECT * EXCLUDE (loaded_at, restocked) FROM dated_return_lines WHERE restocked
