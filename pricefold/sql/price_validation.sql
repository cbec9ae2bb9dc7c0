SELECT source_file, line_no, reject_reason FROM validated
