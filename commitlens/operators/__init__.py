"""DataFrame -> DataFrame building blocks shared by the reports.

* ``cohorts``   valid users, distinct records, follower and sign-up cohorts
* ``ranking``   exact positions, top fractions, running totals, value ranks
* ``joins``     measured broadcast lookups and skew-split joins
* ``sequences`` previous/next event per key without a whole key in one task
* ``stats``     correlations, distribution summaries, least squares
* ``graph``     connected components
"""
