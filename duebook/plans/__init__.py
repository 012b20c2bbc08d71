"""Jobs that read a data directory, apply operators, write outputs and return the result.

Every job is called as ``job(spark, data_dir)``. Jobs that write output accept ``out_dir`` (default:
a new directory under ``spark.checkpoint.dir``) and return the rows read back from it.
Date-dependent jobs accept ``run_date``; see ``duebook.settings`` for its default and for the salt.
"""
