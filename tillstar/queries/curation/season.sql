SELECT transaction_id, transaction_date, season FROM cleaned
