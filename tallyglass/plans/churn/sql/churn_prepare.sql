SELECT * FROM ${finite_accounts} JOIN clients_information USING (userid)
