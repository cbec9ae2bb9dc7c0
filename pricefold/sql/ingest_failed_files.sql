SELECT bundle, source_file, fatal_lines, first_fatal_line FROM failed
