SELECT source_table, tot_benes, tot_srvcs, avg_srvc_smtd_chrg, avg_medcr_alwd_amt,
       avg_medcr_pymt_amt
FROM cleaned
