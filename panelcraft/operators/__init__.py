"""DataFrame -> DataFrame operators for panel data.

Operators are pure: they build a lazy plan and never mutate or collect their
inputs.  The only driver-side values are table-wide scalars such as quantile
bounds, which enter later plans as literals.
"""
