"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column (or `vec_id` and `embedding`)
and reads only the columns it documents. Operators that return their input rows pass all other columns
through, except that a result column replaces any input column of the same name.
"""
