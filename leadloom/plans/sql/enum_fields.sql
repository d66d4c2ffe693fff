SELECT dim_name, 'UF_CRM_' || unnest(generate_series(first_no, last_no)) AS uf_id
FROM (VALUES ('dim_brand', 101, 102), ('dim_model', 103, 107), ('dim_trim', 108, 112), ('dim_gearbox', 113, 113),
             ('dim_sales_type', 114, 115), ('dim_dealer', 116, 119), ('dim_city', 120, 123), ('dim_enquiry', 124, 125))
     AS ranges(dim_name, first_no, last_no)
