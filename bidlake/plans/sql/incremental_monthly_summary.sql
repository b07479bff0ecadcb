SELECT after_batch AS batch_no, month, count(*) AS applications, round(avg(total)) AS avg_services_requested
FROM kept_after_batch
GROUP BY after_batch, month
