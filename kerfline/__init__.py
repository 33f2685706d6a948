"""kerfline: plate-shop reconciliation jobs on Spark.

Reconciles ERP order, demand and stock exports with the plate-cutting archive
and the folders of production confirmation files: what was cut but never
confirmed, which open orders absorb it, which confirmations failed to post,
and which stock should move to cover a shortage.
"""
