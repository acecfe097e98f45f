"""Spark-native analytics over snapshots of developer accounts.

The library reads a dump of accounts (profile fields with their repositories
and commits nested inside), a raw world gazetteer and later profile crawls,
and answers questions about them as lazy Spark DataFrames: language
popularity, commit activity by hour and by account age, follower
correlations, places, data-quality audits, profile merges and streams.

Layout:

* ``commitlens.sources``   readers, writers and stored tables
* ``commitlens.functions`` Column -> Column building blocks
* ``commitlens.operators`` DataFrame -> DataFrame building blocks
* ``commitlens.plans``     the reports, each a composition of the above
* ``commitlens.streaming`` incremental versions of reports and merges
"""

__version__ = "0.1.0"
