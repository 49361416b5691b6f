"""Royalty data mart on Spark.

Turns raw music-royalty records (payout and reservation lines, processes,
usage reports, work and rights-holder snapshots, the member register and a
legacy ledger) into a star-schema mart: staging tables, dimensions, yearly
payout and reservation facts and a conformed legacy payout fact.

Layout:

* ``sources``    reading inputs with declared schemas, writing mart tables
* ``functions``  Column -> Column helpers (labels, names, dates, money, codes)
* ``operators``  reusable DataFrame -> DataFrame operators (latest snapshot,
                 key remapping, bucket shares, graph walks, ...)
* ``plans``      the table builds and reports, each a pure DataFrame plan,
                 plus the load jobs that write them
* ``streaming``  incremental maintenance of the payout fact and running totals
"""

__version__ = "0.1.0"
