SELECT pid, vec FROM catalogues WHERE file_name = 'products.csv'
