"""Training-data operators: language, duplicates, personal data, quality, mixing.

Every operator takes a DataFrame of documents (a table that holds at least an
id and a text column; other columns are ignored or carried through) and
returns a DataFrame.  ``queries`` has one function ``(spark, data_dir)`` for
each operator that applies it to a whole table.
"""
