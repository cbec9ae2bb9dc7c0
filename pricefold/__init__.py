"""pricefold: Spark jobs over a landed retail price feed.

The feed arrives as daily bundles of per-retailer archives of pipe-delimited
files.  The library validates every line, accounts for the rejects, keeps the
cheapest price per retailer, banner and barcode, publishes each load as a
snapshot, and answers barcode lookups and description searches over it.

Everything is expressed as DataFrame -> DataFrame or Column -> Column
functions so Catalyst can prune, push down and plan the work.
"""
