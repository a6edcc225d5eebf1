"""Jobs over the live review feed and over review files landing in a folder.

Every job reads an unbounded file source, keeps its progress (and any operator
state) in a checkpoint folder, and writes through ``foreachBatch`` into a
*batch log*: one folder per micro-batch id, overwritten when a batch is
replayed. A restart therefore resumes from the last committed batch, and a
batch that was half-written before a failure is rewritten whole, never
appended twice. Readers turn the log into the job's table.
"""
