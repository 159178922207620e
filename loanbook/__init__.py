"""loanbook: lending-book analytics as lazy Spark DataFrame operators.

Portfolio KPIs, arrears ageing, branch and officer rankings, management
report packs, ledger-to-statement reconciliation, cleaning and profiling of
raw MIS exports, collection forecasts and loan risk models, each expressed
with the DataFrame API so that Catalyst plans and Spark executes them.
"""

__version__ = "0.1.0"
