SELECT src_order, file_name, place AS line_no, line_text FROM csv_cells WHERE source = 'ratings'
