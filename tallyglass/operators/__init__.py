"""Domain-agnostic DataFrame transformations.

Statistical operators take a value column name and optional grouping columns, ``by``. Null keys form
their own group unless documented otherwise. To process several columns in one pass, unpivot them
with ``reshape.stack`` and group by the column name.

No operator assumes that groups are few or small. Grouping columns must not be named ``value`` or
``frequency``, or collide with an output column. Names starting with an underscore are reserved for
internal use.
"""
