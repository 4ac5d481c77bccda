"""Operators for preparing language-model training data, as Spark jobs over document tables.

Each module holds one operator with its general interface; `jobs` holds ready-made jobs over a
folder of tables. Intermediate tables are written under the session's shared checkpoint folder,
so a lost executor costs only the tasks it was running.
"""
