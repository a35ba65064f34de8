"""Column expressions: predicates and scalar functions used by the reports."""

from hospark.functions.expressions import *
