-- uses: scored
SELECT row_id, junction_name, fine_amount FROM scored
