"""The revenue models and reports, each a function from DataFrames to a DataFrame.

Modules follow the warehouse layers: ``staging`` cleans raw tables,
``intermediate`` adds business logic, ``marts`` publishes the star schema, and
the remaining modules build reports and checks on top of those models. Next to
each model sits a DuckDB SQL statement that states the same result declaratively;
the tests compare the two.
"""
