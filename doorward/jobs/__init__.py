"""Job entry points. Each job reads tables from a folder, processes them and returns a DataFrame.

Every job takes a SparkSession and a `source`, which is an export folder, a snapshot folder or `Folders`.
Jobs that write also take an `output_dir`, which defaults to a new folder under
`spark.checkpoint.dir`. Rerunning with the same `output_dir` resumes an interrupted run without repeating
completed work. Jobs that modify tables publish a snapshot there, which can be the next job's `source`.
"""
