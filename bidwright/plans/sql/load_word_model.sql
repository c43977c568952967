SELECT word, vec, line_no, n_lines FROM vocabulary
