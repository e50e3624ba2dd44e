"""Jobs over a folder of tables, one function per report, each taking
``(spark, tables_dir)``; reference SQL for cross-checks sits beside them."""
