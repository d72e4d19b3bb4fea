SELECT * FROM sink_batches QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)
