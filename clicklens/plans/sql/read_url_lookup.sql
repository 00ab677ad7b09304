SELECT url FROM url_lookup
