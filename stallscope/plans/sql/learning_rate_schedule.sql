-- Stepped-decay rate at each epoch of each run.
SELECT run, CAST(e AS INTEGER) AS epoch, lr_init * pow(lr_decay, floor(e / decay_every)) AS lr
FROM run_configs, LATERAL (SELECT unnest(range(start_epoch, end_epoch)) AS e)
