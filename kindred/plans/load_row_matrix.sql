-- Every row, floats widened to double.
select row_id, features::double[] as features from matrix_rows
