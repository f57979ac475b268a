SELECT * FROM unpivot_measures JOIN measure_names USING (source_id)
