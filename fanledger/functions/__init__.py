"""Column expressions for the platform's business rules.

All are built from Spark's own functions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from fanledger.functions import rules

__all__ = ["rules"]
