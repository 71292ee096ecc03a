"""orgweave: a company knowledge graph kept as Spark DataFrames.

The graph holds companies (Organization), acquired companies (Subsidiary) and
people (Person), linked by ACQUIRED, WORKS_AT and EX_EMPLOYEE_OF edges.  It is
built from landing record tables with keyed upserts, kept current from a change
feed with Structured Streaming, and queried with plain DataFrame plans.
"""

__all__ = ["session"]
