SELECT file_name, pid, vec, norm(vec) AS norm, line_no FROM catalogues
