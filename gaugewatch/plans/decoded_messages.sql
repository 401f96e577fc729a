-- The readings of the well-formed messages.
SELECT * FROM ({{inspected_messages}}) WHERE reason IS NULL
