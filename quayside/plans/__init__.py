"""The jobs: one function of (spark, source_dir) each, composed from the operators, with
reference SQL for each job beside it."""
