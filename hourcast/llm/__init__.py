"""Text corpus preparation for language model training.

Operators take and return DataFrames. Document operators require an integer `doc_id` column and a `text` column.
Unless its docstring lists the output columns, an operator preserves all other columns, regardless of name, and
any column it adds overwrites one with the same name. `queries` applies the operators to a directory of tables.

Nothing else in the library depends on this package.
"""
