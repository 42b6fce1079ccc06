"""Column expressions shared by the operators."""

from claimspark.functions.columns import *
