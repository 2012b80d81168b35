"""Progress analytics over staged, gated plans, for many owners at once.

A plan is a three-level hierarchy: stages hold repositories, repositories hold
ordered tasks. Owners complete tasks by sending commands; gates decide what is
unlocked. Every function here is a DataFrame-to-DataFrame transformation keyed
by ``owner_id``, so the work partitions by owner and scales with the data.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
