-- The fields of the standard header.
SELECT [
    'txn_id', 'account_sender_name', 'amount', 'account_receiver_name', 'sender_country',
    'booked_at', 'memo'
]
