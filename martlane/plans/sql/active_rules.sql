SELECT source_table, operate_type, sink_type, sink_table, sink_columns,
       coalesce(sink_pk, 'id') AS sink_pk, sink_extend,
       CASE WHEN sink_type = 'hbase' THEN 'dim' WHEN sink_type = 'kafka' THEN 'fact' ELSE 'none' END AS kind
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY rule_seq DESC) AS rn
    FROM sink_rules
)
WHERE rn = 1 AND lower(op) <> 'delete'
