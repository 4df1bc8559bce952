"""Constraint-checked, repeatable loads of a normalised recruitment schema on Spark.

The package turns raw agency feeds (names and free text, never surrogate ids)
into sixteen keyed tables: it resolves natural keys to ids, rejects rows that
break a declared rule, skips rows whose key is already stored, numbers new
rows without gaps and stamps them with a load date.  Reports, data-quality
checks, streaming loads and small learning jobs run on the stored tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
