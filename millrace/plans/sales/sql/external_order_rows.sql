-- uses: order_rows, serial_days
SELECT o.*, day FROM order_rows AS o JOIN serial_days ON serial = entry_day
WHERE order_class = 'EXTERNAL'
