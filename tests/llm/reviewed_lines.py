"""Lines written and labelled by hand, separately from the built-in training examples. All credentials are fake."""

# Pairs of a line template and the secret that fills its placeholder.
SECRET_LINES = [
    ("DB_PASSWORD={}", "Vikalu83@k9Zq71x"),
    ("DB_PASSWORD={}", "Vikalu83&k9Zq71x"),
    ("password: {}", "Xk9@mP2vL8qR"),
    ("password  =  {}", "Vikalu8351"),
    ("password:\t{}", "Vikalu8351"),
    ("<password>{}</password>", "Vikalu8351"),
    ('password = "{}"', "correct horse battery staple"),
    ("STRIPE_KEY_PROD={}", "q8ZtR2mWx5LbN7cKd3VyH9gFs4JpA6eU"),
    ("PRODUCTION_DATABASE_PASSWORD={}\nDEBUG=0", "@tumn(Leaf);77,x"),
    ("Server=db1;User Id=sa;Password={};Encrypt=true", "Wint3r!sComing"),
    (
        "https://api.example.com/v1/items?access_token={}&page=2",
        "c41d9e07b2f84a6d93e1507fa8b36c2d",
    ),
    ('DATABASE_URL="postgres://shop:{}@db.example.com:5432/shop"', "p@ss:W0rd!9"),
    ("redis://:{}@cache.example.com", "h7Gq2LmZ9xTb"),
    ('{{"user": "kim", "password": "{}", "remember": true}}', 'Tr0ub4dor\\"&3'),
    ("spring.datasource.password={}", "Maple$yrup2019"),
    ("mysql --user kim --password {} shop", "s0Lar#Flare88"),
    ("PGPASSWORD={} psql -h db", "blueWhale_4471"),
    ('const apiKey: string = "{}";', "Zx81KqP0vRt5Ym3NcW7bLs2D"),
    ('clientSecret := "{}"', "9fK~2bQ.x7Lm_Rz4Tn8Vw1Yc5Hd3Jg6P"),
    ("config['api_token'] = '{}'", "5b0e7c1a94d2f8367e0ab1c9d4f25e68"),
    (
        'curl -H "X-Api-Key: {}" https://example.com',
        "7d2c91fe-40ab-4c37-9e15-b86a03f4d7c2",
    ),
    ("Authorization: Basic {}", "a2ltOk1hZGVVcFBhc3MxMjM="),
    ("the wifi password is {}.", "Garden5nail!"),
    ("  smtp_pass: '{}'", "mauve otter 19 drums"),
    ("<ApiToken>{}</ApiToken>", "Lq4Wn8Zc2Xv6Bm0Kj5Hg9Fd3"),
    ("JWT_SECRET_V2={}", "u3N+k8Qz/Wd1Rr7Yp0Lx5Tc9Vb2Mg6Hs4Aj8Ef1Ik0="),
    ("set pwd={}", "Qw3rty^uiop"),
    ("ADMIN_PASSWORD: {}  # change later", "hunter2022"),
    ("aws_secret_access_key\t=\t{}", "Pz7r/K2mXq9Lb4+Tn1Vc8Wd5Hs3Jy6Fg0Ae2Ru7M"),
    ("passphrase: `{}`", "violet kettle jumps north"),
]

NON_SECRET_LINES = [
    "password = os.environ['DB_PASSWORD']",
    "password = getpass()",
    "self.token = response.json()",
    "api_key: ${API_KEY}",
    "DB_PASSWORD=$DATABASE_PASSWORD",
    "password: {{ vault_db_password }}",
    "token: <your-token-here>",
    "password: ********",
    "password: required",
    '"password": "Please enter your password"',
    "'password_hint' => 'Use twelve or more characters',",
    "password_min_length = 1200",
    "PASSWORD_FILE=/run/secrets/db_password",
    "token_url: https://login.example.com/oauth2/token",
    "token_type: Bearer",
    "secretName: billing-certificates",
    "key: customer_address",
    "primary_key = 'order_line_id'",
    "cache_key = 3f9a1c7e5b2d8046f1a3c5e7b9d20468",
    "author: Kim Larsson",
    "keyboard: Model2000X",
    "passengers: 1204500",
    "The key: practise every single day.",
    "Password: something that you should never share",
    "Here is the secret: butter makes everything better.",
    "The total is 1234567 this year.",
    "request_id=7d2c91fe-40ab-4c37-9e15-b86a03f4d7c2",
    "image: registry.example.com/shop@sha256:5b0e7c1a94d2f8367e0ab1c9d4f25e685b0e7c1a94d2f8367e0ab1c9d4f25e68",
    "<key>CFBundleIdentifier</key>",
    '<input type="password" name="password" class="form-control">',
    "contact: kim.larsson@example.com",
    "version = 3.11.4-rc1",
    "started: 2016-04-11T10:15:00Z",
    "https://example.com/watch?v=dQ4w9WgXc3k&list=summer",
    "git@example.com:shop/checkout-service.git",
]
