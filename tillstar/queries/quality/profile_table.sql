SELECT 'till_lines' AS table_name, * FROM (WITH profiled AS (FROM till_lines) {{quality/_profile}})
