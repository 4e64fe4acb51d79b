"""Generic DataFrame operators.

They take column names and know nothing about clinical data; the plans in
``noteledger.plans`` compose them.
"""
