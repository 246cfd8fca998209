"""stepfree: rail-station accessibility analytics on Spark.

Lands raw transit files (ZIP archives of tab-separated tap counts, JSON
snapshots) into Bronze, cleans and joins them into Silver, and ranks
stations for step-free access work in Gold. Every step is a DataFrame
transformation that Spark plans and distributes.
"""
